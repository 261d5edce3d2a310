WITH people AS (
    SELECT DISTINCT cst_id, bdate, upper(cst_lastname) AS last_name,
        string_split(upper(cst_firstname), '') AS letters
    FROM $silver_customers
    JOIN $silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE cst_firstname <> '' AND cst_lastname <> ''
), pairs AS (
    SELECT a.cst_id AS cst_id_a, b.cst_id AS cst_id_b, bdate, a.letters AS x, b.letters AS y,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM people AS a JOIN people AS b USING (bdate, last_name)
    WHERE a.cst_id < b.cst_id
), measured AS (
    -- DuckDB's levenshtein counts bytes, so each pair is respelled in one-byte characters.
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN x], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN y], '')
    ) AS edits
    FROM pairs
)
SELECT cst_id_a, cst_id_b, min(bdate) AS birthdate, min(edits)::INT AS name_distance
FROM measured
WHERE edits <= 2
GROUP BY ALL
