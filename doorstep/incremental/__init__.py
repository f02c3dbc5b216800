"""State for incremental processing: tracks processed files and the progress of crawls and probes."""
