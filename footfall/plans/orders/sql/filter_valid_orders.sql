SELECT *, ${amount_value} AS paid_amount FROM shop_orders WHERE status = 'paid' AND paid_amount > 0
