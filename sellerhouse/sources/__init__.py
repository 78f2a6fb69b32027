"""Table readers and writers. Paths may be any file system URI that Spark supports."""
