WITH named AS (
    SELECT *, lower(trim(member_name, ' ')) AS name FROM ${current_members} WHERE name <> ''
)
SELECT
    a.member_id AS member_id_a, b.member_id AS member_id_b,
    a.member_name AS name_a, b.member_name AS name_b, (a.name <> b.name)::INT AS edits
FROM named a JOIN named b USING (age, gender, state)
WHERE a.member_id < b.member_id AND list_bool_or(list_transform(
    generate_series(0, length(a.name)),
    lambda same: left(a.name, same) = left(b.name, same) AND (
        a.name[same + 2:] IN (b.name[same + 2:], b.name[same + 1:])
        OR a.name[same + 1:] = b.name[same + 2:]
    )
))
