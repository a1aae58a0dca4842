SELECT * EXCLUDE (occurred_at, is_loadable) FROM export_records WHERE is_loadable
