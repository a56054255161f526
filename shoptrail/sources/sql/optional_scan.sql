WITH batches AS (
    SELECT day::DATE AS batch_date, 'extracted_data_' || day::DATE || '.csv/' AS folder
    FROM generate_series(DATE '2024-01-12', DATE '2024-01-18', INTERVAL 1 DAY) AS days(day)
)
SELECT batch_date,
       EXISTS (FROM headers WHERE starts_with(object_name, folder)) AS present,
       (SELECT count(*) FROM headers WHERE starts_with(object_name, folder)) AS file_count,
       (SELECT count(*) FROM good_lines WHERE starts_with(object_name, folder)) AS row_count
FROM batches
