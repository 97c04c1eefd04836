SELECT load_date FROM batch_records WHERE table_name = 'products'
INTERSECT
SELECT load_date FROM batch_records WHERE table_name = 'category_translation'
