-- Family golden record over the stored rows plus the counted delivered rows.
{merged_golden}
SELECT email,
       CASE WHEN email IS NULL THEN MAP {}::MAP(VARCHAR, VARCHAR)
            ELSE map_from_entries(list(struct_pack(k := attribute, v := value) ORDER BY attribute)) END AS attributes
FROM best_after GROUP BY email
