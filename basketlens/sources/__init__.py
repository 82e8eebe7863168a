"""Table readers, CSV readers and writers, and the export-file parser."""
