"""Data sources: folder trees, workbooks, text files, column catalogs, name requests and tables."""
