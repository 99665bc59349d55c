"""Writers for backups, reports, upserted tables and line-protocol text."""
