"""DataFrame -> DataFrame building blocks: parsing, enrichment, versions, cells, graphs."""
