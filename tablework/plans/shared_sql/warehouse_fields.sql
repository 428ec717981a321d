-- One row per field of every non-empty warehouse line; value is null unless the field is valid.
layouts (table_name, fields) AS (
    VALUES
    ('region', 'r_regionkey:int r_name r_comment'),
    ('nation', 'n_nationkey:int n_name n_regionkey:int n_comment'),
    ('customer', 'c_custkey:bigint c_name c_address c_nationkey:int c_phone c_acctbal:money
        c_mktsegment c_comment'),
    ('supplier', 's_suppkey:int s_name s_address s_nationkey:int s_phone s_acctbal:money
        s_comment'),
    ('part', 'p_partkey:bigint p_name p_mfgr p_brand p_type p_size:int p_container
        p_retailprice:money p_comment'),
    ('partsupp', 'ps_partkey:bigint ps_suppkey:int ps_availqty:int ps_supplycost:money ps_comment'),
    ('orders', 'o_orderkey:bigint o_custkey:bigint o_orderstatus o_totalprice:money
        o_orderdate:date o_orderpriority o_clerk o_shippriority:int o_comment'),
    ('lineitem', 'l_orderkey:bigint l_partkey:bigint l_suppkey:int l_linenumber:int
        l_quantity:money l_extendedprice:money l_discount:money l_tax:money l_returnflag
        l_linestatus l_shipdate:date l_commitdate:date l_receiptdate:date l_shipinstruct
        l_shipmode l_comment')
),
raw_fields AS (
    SELECT table_name, file_path, line_no, place,
           split_part(field, ':', 1) AS column_name,
           split_part(field, ':', 2) AS kind,
           string_split(line, '|')[place] AS raw
    FROM layouts
    JOIN unnest(regexp_split_to_array(fields, '\s+')) WITH ORDINALITY AS _(field, place) ON true
    JOIN landing_lines
      ON table_name = regexp_extract(file_path, '^warehouse/([^/]*)/[^/]*\.tbl$', 1)
    WHERE line <> ''
),
fields AS (
    SELECT *,
           CASE WHEN CASE kind
               WHEN 'int' THEN raw SIMILAR TO ' *-?\d+ *' AND try_cast(raw AS int) IS NOT NULL
               WHEN 'bigint' THEN raw SIMILAR TO ' *-?\d+ *' AND try_cast(raw AS bigint) IS NOT NULL
               WHEN 'money' THEN raw SIMILAR TO ' *-?\d+(\.\d+)? *'
                   AND try_cast(raw AS decimal(12, 2)) IS NOT NULL
               WHEN 'date' THEN raw SIMILAR TO ' *\d{4}-\d\d-\d\d *'
                   AND try_cast(raw AS date) IS NOT NULL
               ELSE raw <> ''
           END THEN raw END AS value
    FROM raw_fields
),
text_rows AS (
    SELECT table_name, file_path, list(value ORDER BY place) AS f
    FROM fields
    GROUP BY table_name, file_path, line_no
)
