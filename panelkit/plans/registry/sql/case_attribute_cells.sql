-- uses: attribute_cells, attribute_emptiness
SELECT attribute_cells.* FROM attribute_cells JOIN attribute_emptiness USING (attribute) WHERE kept
