"""Writers for files, incrementally loaded tables and lineage servers."""
