"""Models of the pipeline: conformed feeds, the star schema, reports and runs."""
