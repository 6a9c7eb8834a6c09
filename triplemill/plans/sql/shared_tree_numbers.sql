SELECT held.holder, tree_number, descriptor
FROM held JOIN held AS too USING (tree_number) JOIN active_topic ON descriptor = too.holder
WHERE held.holder <> descriptor
