-- Accounts within two edits of an unmatched company name, compared pair by pair. DuckDB counts
-- edits in bytes, so each pair is first respelled with one byte per character.
WITH known AS (
    SELECT id AS accountid, lower(trim(name, ' ')) AS account_key
    FROM accounts
    WHERE account_key <> ''
), typed AS (
    SELECT lower(trim(company, ' ')) AS company_key FROM jobs WHERE company_key <> ''
    EXCEPT
    SELECT account_key FROM known
), pairs AS (
    SELECT *, string_split(company_key || account_key, '') AS letters,
           array_to_string(list_distinct(letters), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM typed
    JOIN known ON abs(length(company_key) - length(account_key)) <= 2
              AND levenshtein(company_key, account_key) <= 8
)
SELECT company_key, accountid,
       levenshtein(translate(company_key, alphabet, bytes), translate(account_key, alphabet, bytes))
           AS distance
FROM pairs
WHERE distance <= 2
