"""Jobs (stored tables, exports) and named analyses over a raw-data folder."""
