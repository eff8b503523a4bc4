"""End-to-end pipelines built from the operators, and the reports that read their outputs."""
