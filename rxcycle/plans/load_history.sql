-- needs: _history_keys
-- The store after loading the sheet history, last write winning.
SELECT * FROM new_store
