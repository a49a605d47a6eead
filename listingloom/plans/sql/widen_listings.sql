WITH labelled AS (
    SELECT *, map_from_entries(coalesce(attrs, [])) AS labels FROM ordered_records
)
SELECT record_id, listing_id, url, title, category, price, listing_code, full_title, description, contact_name, date,
       phone,
       labels['Kateqoriya'] AS property_type, labels['Şəhər'] AS city, labels['Otaq Sayı'] AS rooms,
       labels['Mərtəbə'] AS floor, labels['Mərtəbə sayı'] AS floors, labels['Sahə'] AS area,
       labels['Ünvan'] AS address, labels['Qiymət'] AS listed_price,
       (cardinality(labels)
           - list_count([property_type, city, rooms, floor, floors, area, address, listed_price]))::INTEGER AS other_labels
FROM labelled
