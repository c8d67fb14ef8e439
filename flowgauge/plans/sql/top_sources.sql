SELECT addresses[1] AS address1, addresses[2] AS address2, addresses[3] AS address3,
       counts[1] AS value1, counts[2] AS value2, counts[3] AS value3
FROM (
    SELECT list_concat(list(src_ip ORDER BY n DESC, src_ip NULLS FIRST), ['', '', '']) AS addresses,
           list_concat(list(n ORDER BY n DESC), [0, 0, 0]) AS counts
    FROM (SELECT src_ip, count(*) AS n FROM flows GROUP BY src_ip)
)
