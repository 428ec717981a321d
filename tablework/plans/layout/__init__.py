"""Sort order, row groups and selective scans."""
