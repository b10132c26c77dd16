SELECT tab, code_type, code, baby_count, if(code_type = 'ICD-10-CM', 'diagnosis', 'procedure') AS kind
FROM codelists
WHERE code_type IN ('ICD-10-CM', 'CPT', 'ICD-10-PCS')
