"""Reading and writing tables, snapshots and stored feed responses."""
