"""Writers: database tables, files, archives and broker topics."""
