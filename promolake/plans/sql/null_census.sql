SELECT count(*) - count(COLUMNS(*)) FROM {{typed_records}}
