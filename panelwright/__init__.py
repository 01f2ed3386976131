"""Entity x period panels on Spark: sources, column functions, operators,
the aid / NGO-law study's stages, streaming roll-ups and runnable jobs."""
