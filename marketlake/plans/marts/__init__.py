"""Conformed feeds, the star schema and the wide reporting tables."""
