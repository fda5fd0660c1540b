"""Writers: headerless CSV exports and text-folder compaction."""
