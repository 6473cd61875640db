"""Writers: landed tables, tables changed by swapping files, snapshots and JDBC loads."""
