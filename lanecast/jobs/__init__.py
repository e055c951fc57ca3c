"""Jobs that read files and tables and write their results to a namespace. All are safe to rerun."""
