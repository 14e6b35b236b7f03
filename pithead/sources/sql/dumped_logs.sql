-- The logs of the dumps in which every log tuple is sound.
SELECT * EXCLUDE (sound) FROM {{checked_log_tuples}} QUALIFY bool_and(sound) OVER (PARTITION BY file_id)
