SELECT regexp_replace(trim(regexp_replace(cid, '[\r\n]', '', 'g'), ' '), '^[Nn][Aa][Ss]', '') AS cid, bdate, gen
FROM decode_prefixes
