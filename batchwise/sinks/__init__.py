"""Writers for text outputs: key/value lines, labelled reports, exact-N shards, region folders."""
