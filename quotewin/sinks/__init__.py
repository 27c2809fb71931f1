"""Writers: ranking text files, partitioned tables, keyed upserts and the console."""
