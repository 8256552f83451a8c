"""Pipeline stages composed from operators: cleaning, dimensions, warehouse load, ingest."""
