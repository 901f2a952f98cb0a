"""Reading and writing: landed tables with declared schemas, registry API
pages, CSV, JDBC and the snapshot/table helpers of the shared folder."""
