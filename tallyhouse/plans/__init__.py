"""End-to-end pipelines that load folders of CSV files and publish tables and views."""
