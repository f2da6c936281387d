"""Sources: landing folders, ZIP archives, XML documents and their records."""
