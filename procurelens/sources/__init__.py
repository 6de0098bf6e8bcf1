"""Sources and sinks: declared schemas, raw feed scans, canonical conforming, file I/O."""
