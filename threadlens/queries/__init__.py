"""Built-in queries over an archive.

Each query takes a SparkSession and the archive path and returns a DataFrame. Queries that write data accept an
`output` folder, which defaults to shared scratch space that lasts until the application ends.

Unless stated otherwise, posts and comments are deduplicated to their first loaded snapshot with a valid
creation time, and dates and hours are in UTC.
"""
