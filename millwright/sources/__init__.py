"""Data sources and sinks: tables, CSV exports, JSON requests and result stores."""
