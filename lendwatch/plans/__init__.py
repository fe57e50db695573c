"""The jobs: ETL tables, star schema, reporting views, reports and dashboards."""
