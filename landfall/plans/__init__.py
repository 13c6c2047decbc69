"""End-to-end jobs that combine operators, write to the lake and report errors."""
