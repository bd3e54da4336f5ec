-- uses: cleaned_writings
WITH words AS (
    SELECT form, count(*) AS occurrences
    FROM (SELECT unnest(string_split(clean, ' ')) AS form FROM cleaned_writings WHERE kind = 'post')
    WHERE length(form) >= 3
    GROUP BY form
), endings (plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
           ('men', 'man'), ('ies', 'y')
), candidates AS (
    SELECT form, left(form, length(form) - length(plural)) || singular AS lemma, occurrences
    FROM words JOIN endings ON ends_with(form, plural)
)
FROM candidates
WHERE length(lemma) < length(form) AND lemma IN (SELECT form FROM words) AND form NOT IN (SELECT form FROM lemmas)
QUALIFY row_number() OVER (PARTITION BY form ORDER BY length(lemma), lemma) = 1
