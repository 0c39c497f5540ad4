"""Writers that commit atomically, so every job can be safely restarted."""
