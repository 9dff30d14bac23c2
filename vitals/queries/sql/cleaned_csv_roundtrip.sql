SELECT * FROM meal_items
