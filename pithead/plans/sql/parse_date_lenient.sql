SELECT response_id, entry_no, time, date FROM {{weather_entries}}
