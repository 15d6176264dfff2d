-- The parts of each distinct typed tree name.
-- needs: name_spacing
WITH heads AS (
    SELECT *,
           regexp_extract(name_normalized, '^[A-ZÀ-Ý][a-zà-ÿ]+(?: (cf|aff)\.?)? ([a-zà-ÿ×]+)(.*)',
                          ['qualifier', 'epithet', 'remainder']) AS head,
           CASE WHEN regexp_full_match(lower(name_normalized), 'morfo-esp[ée]cie [0-9]+')
                    THEN 'morphospecies'
                WHEN regexp_full_match(name_normalized, '[A-ZÀ-Ý][a-zà-ÿ]+( sp\.?)?')
                    THEN 'genus_only'
                WHEN head['epithet'] <> '' THEN 'ok'
                ELSE 'unparseable' END AS parse_status
    FROM name_spacing
), tails AS (
    SELECT *,
           regexp_extract(head.remainder,
                          '^(|.*?[^\p{L}\p{N}_])((?:var\.|subsp\.|f\.|forma) [A-Za-zà-ÿ-]+)(.*)',
                          ['before', 'rank', 'after']) AS tail
    FROM heads
)
SELECT species_raw,
       coalesce(regexp_replace(species_raw, $padding), '') AS name_raw,
       name_normalized,
       if(parse_status IN ('ok', 'genus_only'), split_part(name_normalized, ' ', 1), NULL) AS genus,
       if(parse_status = 'ok', head.epithet, NULL) AS epithet,
       if(parse_status = 'ok', nullif(tail.rank, ''), NULL) AS infraspecific,
       CASE WHEN parse_status <> 'ok' THEN NULL
            WHEN tail.rank = '' THEN nullif(trim(head.remainder, ' '), '')
            ELSE coalesce(nullif(trim(tail.after, ' '), ''), nullif(trim(tail.before, ' '), ''))
       END AS author,
       if(parse_status = 'ok', nullif(head.qualifier, '') || '.', NULL) AS identification_qualifier,
       parse_status,
       if(parse_status = 'morphospecies', name_normalized, epithet) AS clean_epithet,
       genus || ' ' || epithet AS binomial
FROM tails
