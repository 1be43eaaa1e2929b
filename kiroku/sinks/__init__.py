"""Writers: delimited text in legacy charsets, tables, reloads and routed exports."""
