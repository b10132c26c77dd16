-- uses: billed_codes, listed_codes
SELECT b.*, l.tab, l.code_type, trim(l.code, ' ') AS code, l.baby_count
FROM billed_codes b JOIN listed_codes l ON b.kind = l.kind AND trim(b.billed, ' ') = trim(l.code, ' ')
