"""Market analytics over the conformed feeds and the star schema."""
