"""End-to-end batch jobs that read input paths and write a report or table, raising on failure."""
