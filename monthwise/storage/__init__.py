"""Result storage: output folders, exports, upserted tables and stage records."""
