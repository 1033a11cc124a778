"""Data-quality audits of the staged feeds and the published marts."""
