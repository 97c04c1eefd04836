SELECT * EXCLUDE load_date
FROM ${dated_catalogues}
WHERE load_date = (SELECT max(load_date) FROM ${catalogue_dates})
