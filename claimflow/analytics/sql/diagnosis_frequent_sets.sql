WITH held AS (
    SELECT DISTINCT member_id, diagnosis FROM ${current_claims} WHERE diagnosis <> ''
), singles AS (
    SELECT
        *, count(*) OVER (PARTITION BY diagnosis) AS holders,
        count(DISTINCT member_id) OVER () AS everyone
    FROM held
    QUALIFY holders >= 5 AND holders * 100 >= everyone
), twos AS (
    SELECT
        member_id, everyone, [a.diagnosis, b.diagnosis] AS diagnoses,
        a.holders / everyone * b.holders / everyone AS expected
    FROM singles a JOIN singles b USING (member_id, everyone)
    WHERE a.diagnosis < b.diagnosis
    QUALIFY count(*) OVER (PARTITION BY a.diagnosis, b.diagnosis) * 100 >= everyone
), threes AS (
    SELECT
        member_id, everyone, list_append(twos.diagnoses, diagnosis) AS diagnoses,
        expected * holders / everyone AS expected
    FROM twos JOIN singles USING (member_id, everyone)
    WHERE diagnosis > twos.diagnoses[2]
    QUALIFY count(*) OVER (PARTITION BY twos.diagnoses, diagnosis) * 100 >= everyone
), fours AS (
    SELECT member_id, everyone, list_append(diagnoses, diagnosis), expected * holders / everyone
    FROM threes JOIN singles USING (member_id, everyone)
    WHERE diagnosis > diagnoses[3]
)
SELECT
    diagnoses, len(diagnoses)::INT AS set_size, count(*) AS members,
    members / everyone AS support, support / max(expected) AS lift
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY diagnoses, everyone
HAVING members >= 5 AND members * 100 >= everyone
