"""Storage benchmarks: size and run time by file format, codec and compression level."""
