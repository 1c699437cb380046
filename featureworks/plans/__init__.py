"""End-to-end jobs that read input paths or tables and publish results to an output directory."""
