WITH RECURSIVE {{tagged_nodes}}
SELECT pk, sk, path, tag, value FROM leaves
