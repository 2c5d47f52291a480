"""Order sources and sinks: storage formats, landed files, versioned tables and the data generator."""
