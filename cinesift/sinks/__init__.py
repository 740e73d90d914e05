"""Writers: new tables, appends and restartable loads."""
