"""End-to-end jobs that stage and load the warehouse from extracts or landed files."""
