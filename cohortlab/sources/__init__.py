"""Sources and sinks: table readers, CSV extracts, raw extract lines and report files."""
