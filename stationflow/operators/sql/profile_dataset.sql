-- Row count, column count and column names of the hand-off rows.
SELECT count(*)::BIGINT AS n_rows, 3::INTEGER AS n_columns, 'id,label,created_at' AS columns FROM handoff_rows
