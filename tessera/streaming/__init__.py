"""Jobs that read tables as streams and keep a table that survives restarts."""
