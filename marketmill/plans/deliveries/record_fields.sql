-- Each CSV record with its unquoted fields, and with its values, in which the missing ones are null.
WITH split_records AS (
    SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_records
)
SELECT *, [if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, f) FOR f IN fields] AS texts,
       [if(strftime(try_strptime(f, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f AND f NOT LIKE '0000%',
           try_cast(f AS TIMESTAMP), NULL) FOR f IN fields] AS times
FROM split_records
