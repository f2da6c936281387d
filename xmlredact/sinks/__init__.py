"""Sinks: XML folders, one merged XML document, ZIP archives and tables."""
