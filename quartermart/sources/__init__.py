"""Sources and sinks: landing-area checks, CSV snapshot readers, table readers and writers."""
